-- Each content's last change, unless that deletes it.
-- uses: catalog_changes
SELECT * EXCLUDE (record_ts, seq), record_ts AS updated_ts
FROM catalog_changes
QUALIFY listed AND row_number() OVER (PARTITION BY content_id ORDER BY record_ts DESC, seq DESC) = 1
