-- Ordinal flood-hazard rank per polygon.
SELECT polygon_id, fld_zone, zone_subty,
       CAST(CASE WHEN fld_zone IS NULL OR fld_zone = '' THEN 0
            WHEN starts_with(upper(fld_zone), 'V') THEN 5
            WHEN upper(fld_zone) IN ('A', 'AE', 'AH', 'AO', 'AR', 'A99') THEN 4
            WHEN upper(fld_zone) = 'D' THEN 2
            WHEN upper(fld_zone) = 'X' THEN CASE WHEN contains(coalesce(zone_subty, ''), '0.2') THEN 1 ELSE 0 END
            ELSE 3 END AS INT) AS flood_risk_ord
FROM flood_polygons
