SELECT market_id, indicator, observation_date, coalesce(r.value, h.value) AS value, release_id,
       published_at,
       CASE WHEN release_id IS NULL THEN 'kept' WHEN h.market_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS change
FROM ($observations) h
FULL JOIN (FROM ($valued_releases)
           QUALIFY row_number() OVER (PARTITION BY market_id, indicator, observation_date
                                      ORDER BY published_at DESC, release_id DESC) = 1) r
USING (market_id, indicator, observation_date)
