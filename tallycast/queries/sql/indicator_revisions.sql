SELECT market_id, indicator, observation_date, n_releases, first_value, value,
       value - first_value AS revision, published_at
FROM (SELECT market_id, indicator, observation_date, count(*) AS n_releases,
             first(value ORDER BY published_at, release_id) AS first_value,
             last(value ORDER BY published_at, release_id) AS value,
             max(published_at) AS published_at
      FROM ($valued_releases)
      GROUP BY market_id, indicator, observation_date)
