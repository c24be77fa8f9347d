-- uses: views_by_content
SELECT request_id, content_id, v.count IS NOT NULL AS found, coalesce(v.count, 0) AS count
FROM view_requests LEFT JOIN views_by_content v USING (content_id)
