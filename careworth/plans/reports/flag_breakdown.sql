SELECT focus_flag, count(*) AS hospitals, count(*) / sum(count(*)) OVER () AS list_share
FROM focus_list
GROUP BY focus_flag
