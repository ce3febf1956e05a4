-- uses: agent_connection_history
WITH stays AS (
    SELECT agent_id, agent_address, epoch_us(valid_from) AS since,
           epoch_us(coalesce(valid_to, (SELECT max(event_time) FROM logged))) AS until
    FROM agent_connection_history
), days AS (
    SELECT unnest(range(min(since) // 86400000000, max(until) // 86400000000 + 1)) * 86400000000 AS midnight FROM stays
), shares AS (
    SELECT *, if(agent_address IS NULL, 0, least(until, midnight + 86400000000) - greatest(since, midnight)) AS micros
    FROM stays JOIN days ON since < midnight + 86400000000 AND midnight <= until
)
SELECT agent_id, make_timestamp(midnight)::DATE AS uptime_date, sum(micros) / 1e6 AS connected_s,
       count(DISTINCT agent_address) FILTER (micros > 0) AS addresses
FROM shares
GROUP BY ALL
