-- For a folder that holds the five tables of a store that are not derived.
WITH counts AS (
    SELECT 'company' AS table_name, MAP {
        'key_invalid': count(*) FILTER (copies > 1 OR company_id IS NULL),
        'ticker_repeated': count(*) FILTER (namesakes > 1),
        'ticker_missing': count(*) FILTER (ticker IS NULL),
        'name_missing': count(*) FILTER (company_name IS NULL)
    } AS broken
    FROM (
        SELECT *, count(*) OVER (PARTITION BY company_id) AS copies,
               count(ticker) OVER (PARTITION BY ticker) AS namesakes
        FROM company
    )
    UNION ALL
    SELECT 'price', MAP {
        'key_invalid': count(*) FILTER (copies > 1 OR company_id IS NULL OR date IS NULL),
        'id_invalid': count(*) FILTER (id_copies > 1 OR price_id IS NULL),
        'company_unknown': count(*) FILTER (company_id NOT IN (SELECT company_id FROM company)),
        'negative_open': count(*) FILTER (open < 0),
        'negative_close': count(*) FILTER (close < 0),
        'negative_high': count(*) FILTER (high < 0),
        'negative_low': count(*) FILTER (low < 0),
        'negative_volume': count(*) FILTER (volume < 0)
    }
    FROM (
        SELECT *, count(*) OVER (PARTITION BY company_id, date) AS copies,
               count(*) OVER (PARTITION BY price_id) AS id_copies
        FROM price
    )
    UNION ALL
    SELECT 'financial', MAP {
        'key_invalid':
            count(*) FILTER (copies > 1 OR company_id + period_year + period_month IS NULL),
        'id_invalid': count(*) FILTER (id_copies > 1 OR financial_id IS NULL),
        'company_unknown': count(*) FILTER (company_id NOT IN (SELECT company_id FROM company))
    }
    FROM (
        SELECT *, count(*) OVER (PARTITION BY company_id, period_year, period_month) AS copies,
               count(*) OVER (PARTITION BY financial_id) AS id_copies
        FROM financial
    )
    UNION ALL
    SELECT 'portfolio', MAP {
        'key_invalid': count(*) FILTER (copies > 1 OR portfolio_id IS NULL),
        'company_unknown': count(*) FILTER (company_id NOT IN (SELECT company_id FROM company)),
        'company_missing': count(*) FILTER (company_id IS NULL),
        'date_missing': count(*) FILTER (date_purchased IS NULL),
        'shares_not_positive': count(*) FILTER (coalesce(shares, 0) <= 0),
        'price_missing_or_negative': count(*) FILTER (coalesce(purchase_price, -1) < 0)
    }
    FROM (SELECT *, count(*) OVER (PARTITION BY portfolio_id) AS copies FROM portfolio)
    UNION ALL
    SELECT 'app_logs', MAP {'key_invalid': count(*) FILTER (copies > 1 OR log_id IS NULL)}
    FROM (SELECT *, count(*) OVER (PARTITION BY log_id) AS copies FROM app_logs)
)
SELECT table_name, unnest(map_keys(broken)) AS rule_name, unnest(map_values(broken)) AS "rows"
FROM counts
