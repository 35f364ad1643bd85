WITH {{decoded_events}}
SELECT did,
    count(DISTINCT "partition") AS partitions,
    count(*) FILTER (WHERE key IS NULL) AS keyless,
    count(*) FILTER (WHERE key IS NOT NULL AND key <> did) AS mismatched,
    count(*) AS records
FROM decoded
WHERE did IS NOT NULL
GROUP BY did
HAVING count(DISTINCT "partition") > 1 OR count(*) FILTER (WHERE key IS NULL) > 0
    OR count(*) FILTER (WHERE key IS NOT NULL AND key <> did) > 0
