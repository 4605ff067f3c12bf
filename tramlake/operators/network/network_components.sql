WITH RECURSIVE node AS (SELECT DISTINCT stop_id FROM stops),
visit AS (
    SELECT DISTINCT trip_id, stop_id FROM stop_time JOIN trip USING (trip_id)
    WHERE status IS DISTINCT FROM 'CANCELLED'
), link(a, b) AS (
    SELECT one.stop_id, other.stop_id FROM visit AS one JOIN visit AS other USING (trip_id)
    UNION SELECT stop_id, to_stop_id FROM ${transfers}
    UNION SELECT to_stop_id, stop_id FROM ${transfers}
), reach(stop_id, reached) AS (
    SELECT stop_id, stop_id FROM node
    UNION SELECT stop_id, b FROM reach JOIN link ON a = reached WHERE b IN (FROM node)
)
SELECT stop_id, min(reached) AS component_id, count(*) AS component_size FROM reach GROUP BY ALL
