WITH tidied AS (
    SELECT company_id, company_name, sector AS old_sector, trim(sector, ' ') AS trimmed,
           'abcdefghijklmnopqrstuvwxyz' AS small,
           translate(trimmed[:1], small, upper(small)) || translate(trimmed[2:], upper(small), small)
               AS tidy
    FROM company
), recoded AS (
    SELECT company_id, old_sector,
           CASE WHEN tidy = 'Banking' THEN 'Financials' WHEN tidy = 'Property' THEN 'Real estate'
                WHEN tidy NOT IN ('', '...') THEN tidy END AS known,
           MAP {'Finans': 'Financials', 'Makine': 'Industrials', 'Gıda': 'Consumer',
                'Çimento': 'Materials', 'Yazılım': 'Technology', 'Enerji': 'Energy'} AS trades,
           [x FOR x IN map_keys(trades) IF known IS NULL AND contains(company_name, x)][1]
               AS matched_alias
    FROM tidied
)
SELECT company_id, old_sector, coalesce(known, trades[matched_alias]) AS sector, matched_alias,
       sector IS DISTINCT FROM old_sector AS changed
FROM recoded
