SELECT
    page_id, strftime(timezone('UTC', fetched_at), '%Y-%m-%d %H:%M:%S') AS time_text,
    strftime(timezone('UTC', fetched_at), '%d %B, %Y') AS date_text
FROM fx_pages
