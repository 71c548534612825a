SELECT date,
       CASE WHEN market_cap IS NULL THEN 'unknown' WHEN market_cap >= 1e10 THEN 'large'
            WHEN market_cap >= 1e9 THEN 'mid' ELSE 'small' END AS tier,
       count(*) AS companies, count(*) / max(listed) AS share,
       sum(volume)::BIGINT AS volume_sum, avg(volume) AS volume_mean,
       stddev_samp(volume) AS volume_std
FROM (SELECT *, count(*) OVER (PARTITION BY date) AS listed FROM price)
GROUP BY ALL
