SELECT ad_id, site_code, trigger_at, local_at AS trigger_local,
    strftime(local_at, '%-H') AS hours, strftime(local_at, '%Y') AS year,
    strftime(local_at, '%m') AS month, strftime(local_at, '%d') AS day
FROM triggers
