SELECT on_podium, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM {entries} GROUP BY on_podium
