WITH incoming AS (${prices_from_feeds})
${prices_with_outcomes}
