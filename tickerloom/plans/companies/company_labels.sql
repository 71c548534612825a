WITH caps AS (
    SELECT company_id, arg_max(market_cap, date) AS cap
    FROM price WHERE market_cap IS NOT NULL GROUP BY ALL
)
SELECT company_id, regexp_replace(ticker, '\.IS$', '') AS symbol,
       CASE WHEN contains(symbol, '_') THEN substr(symbol, strpos(symbol, '_') + 1) END
           AS share_class,
       lower(left(symbol, 4) || left(sector, 2)) AS short_code,
       upper(trim(company_name, ' ') || ' ' || trim(sector, ' ')) AS caption,
       (2025 - year(created_at))::INTEGER AS years_on_file,
       format('{:,}', trunc(cap)::BIGINT)
           || if(cap = trunc(cap), '', '.' || split_part(cap::VARCHAR, '.', 2)) AS cap_text
FROM company LEFT JOIN caps USING (company_id)
