-- uses: dead_letters, views_by_content, trending_within_grace, alerts_within_grace
SELECT 'grp00.dlq' AS topic, key, json_object('reason', label, 'raw', raw) AS value
FROM dead_letters
UNION ALL
SELECT 'grp00.views.by-title', content_id, json_object('contentId', content_id, 'count', count)
FROM views_by_content
UNION ALL
SELECT 'grp00.trending', content_id, json_object(
    'contentId', content_id, 'title', title, 'genre', genre,
    'windowStart', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
    'windowEnd', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'), 'count', count)
FROM trending_within_grace
UNION ALL
SELECT 'grp00.alerts.qoe', content_id || '|' || region, json_object(
    'contentId', content_id, 'region', region,
    'windowStart', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'),
    'windowEnd', strftime(window_end, '%Y-%m-%dT%H:%M:%SZ'), 'bufferingCount', buffering_count)
FROM alerts_within_grace
