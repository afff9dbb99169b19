-- One row per owner with per-country statistics in order of the first visit there.
-- include: _visit_stats
SELECT owner,
       list({'country': country, 'visits': visits, 'max_days': max_days, 'min_days': min_days,
             'avg_days': avg_days, 'total_days': total_days} ORDER BY first_start, country) AS countries
FROM stats GROUP BY owner
