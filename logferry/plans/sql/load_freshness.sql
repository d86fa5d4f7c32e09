-- Per spec topic: end of the unbroken run of loaded slots from 2025-02-03, and its lag behind as_of.
WITH slots AS (
  SELECT DISTINCT t.topic, g.s AS slot
  FROM topic_specs t,
       (SELECT unnest(generate_series(TIMESTAMPTZ '2025-02-03 00:00:00+00', TIMESTAMPTZ '2025-02-16 23:50:00+00',
                                      INTERVAL 10 MINUTE)) AS s) g
), loaded AS (
  SELECT sl.topic, sl.slot,
         EXISTS (SELECT 1 FROM load_runs r WHERE r.topic = sl.topic AND r.state = 'success'
                   AND r.interval_start <= sl.slot AND r.interval_end >= sl.slot + INTERVAL 10 MINUTE) AS ok
  FROM slots sl
), gap AS (SELECT topic, min(slot) FILTER (WHERE NOT ok) AS first_gap FROM loaded GROUP BY topic),
last_ok AS (SELECT topic, max(interval_end) AS last_success_end FROM load_runs WHERE state = 'success' GROUP BY topic)
SELECT g.topic, timezone('UTC', coalesce(first_gap, TIMESTAMPTZ '2025-02-17 00:00:00+00')) AS complete_until,
       timezone('UTC', l.last_success_end) AS last_success_end,
       (epoch_ms(TIMESTAMPTZ '2025-02-17 00:00:00+00')
          - epoch_ms(coalesce(first_gap, TIMESTAMPTZ '2025-02-17 00:00:00+00'))) AS lag_ms
FROM gap g LEFT JOIN last_ok l USING (topic)
