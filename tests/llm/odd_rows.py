"""Odd documents, made up for the tests."""

#: Odd texts that every operator must accept.
ODD = [(101, None), (102, ""), (103, " \n\t "), (104, "word"), (105, "a  b \u00a0 c\r\n\nd"), (106, "x" * 100_000), (107, "same text here " * 5000),
       (108, "日本語 と İ Σ é e\u0301 <|endoftext|> </turn>"), (109, "twice the same"), (110, "twice the same"), (110, "twice the same")]
