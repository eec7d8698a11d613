SELECT sent_at::DATE AS sent_day, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       coalesce(sum(births), 0)::BIGINT AS births,
       count(*) FILTER (year IN (SELECT year FROM year_data)) AS stored_year_rows,
       count(*) FILTER (NOT {{is_complete}}) AS incomplete_rows
FROM birth_feed
GROUP BY sent_day
