-- Slots of the span covered by two or more successful runs.
WITH topics AS (SELECT DISTINCT topic FROM load_runs),
slots AS (
  SELECT t.topic, g.s AS slot_start
  FROM topics t,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-03 00:00:00+00', TIMESTAMPTZ '2025-02-16 23:50:00+00',
                                      INTERVAL 10 MINUTE)) AS s) g
)
SELECT sl.topic, timezone('UTC', sl.slot_start) AS slot_start, count(*) AS loads, count(*) FILTER (WHERE r.run_type = 'manual') AS manual_loads
FROM slots sl JOIN load_runs r
  ON r.topic = sl.topic AND r.state = 'success'
 AND r.interval_start <= sl.slot_start AND r.interval_end >= sl.slot_start + INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) >= 2
