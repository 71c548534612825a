WITH margins AS (
    SELECT sector, gross_profit_ttm / revenue_ttm AS margin, min(margin) OVER () AS lowest,
           (max(margin) OVER () - lowest) / 5 AS width
    FROM financial JOIN company USING (company_id)
    WHERE gross_profit_ttm IS NOT NULL AND revenue_ttm > 0
), binned AS (
    SELECT *, if(width = 0, 1, least(5, greatest(1, ceil((margin - lowest) / width))))::INTEGER
               AS bin_no
    FROM margins
)
SELECT sector, bin_no, lowest + (bin_no - 1) * width AS lower_edge,
       lowest + bin_no * width AS upper_edge, count(*) AS reports
FROM binned GROUP BY ALL
