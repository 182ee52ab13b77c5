-- uses: versions, scores
WITH RECURSIVE sightings AS (
    SELECT DISTINCT issue_key, internal_id FROM versions
), links AS (
    SELECT DISTINCT a.issue_key AS here, b.issue_key AS there
    FROM sightings a JOIN sightings b USING (internal_id)
), reachable(issue_key, other) AS (
    SELECT issue_key, issue_key FROM sightings
    UNION
    SELECT issue_key, there FROM reachable JOIN links ON here = other
)
SELECT issue_key, min(other) AS group_key, count(*) AS n_keys,
    coalesce(min(other) FILTER (scored AND other = issue_key), min(other) FILTER (scored))
        AS scored_key
FROM (SELECT *, other IN (SELECT issue_key FROM scores) AS scored FROM reachable)
GROUP BY issue_key
