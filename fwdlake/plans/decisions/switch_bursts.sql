-- uses: fdh_switches
SELECT near_addr, min(switch_time) AS burst_start, max(switch_time) AS burst_end, count(*) AS switches,
       count(DISTINCT (agent_id, ip_version, destination_addr)) AS handles, count(DISTINCT agent_id) AS agents,
       count(DISTINCT destination_addr) AS destinations
FROM (SELECT *, count(*) FILTER (switch_time > before + INTERVAL 600 SECOND)
                    OVER (PARTITION BY near_addr ORDER BY switch_time) AS burst
      FROM (SELECT *, lag(switch_time) OVER (PARTITION BY near_addr ORDER BY switch_time) AS before FROM fdh_switches))
GROUP BY near_addr, burst
HAVING handles >= 2
