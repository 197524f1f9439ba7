-- UTC calendar keys of every play.
WITH e AS (SELECT DISTINCT event_id, update_time, (update_time AT TIME ZONE 'UTC')::DATE AS d FROM play_events)
SELECT event_id,
       strftime(d, '%Y%m%d') AS day_key,
       strftime(d, '%Y%m') AS month_key,
       CASE WHEN d IS NOT NULL THEN printf('%04d-W%02d', isoyear(d), weekofyear(d)) END AS iso_week,
       isodow(d)::INTEGER AS weekday,
       (d::TIMESTAMP AT TIME ZONE 'UTC') AS day_start,
       ((d + 1)::TIMESTAMP AT TIME ZONE 'UTC') AS day_end,
       coalesce(((d + 1)::TIMESTAMP AT TIME ZONE 'UTC'), TIMESTAMPTZ '2099-12-31 00:00:00+00') AS open_end
FROM e
