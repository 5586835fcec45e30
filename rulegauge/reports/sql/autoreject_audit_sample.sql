SELECT *, sha256(site_code || '|' || filter_id || '|' || ad_id) AS draw,
    count(*) OVER (PARTITION BY site_code, filter_id) AS candidates,
    candidates / least(candidates, 5) AS weight
FROM (
    SELECT DISTINCT site_code, filter_id, ad_id FROM firing_rows
    WHERE has_ad AND decision = 'reject'
)
QUALIFY row_number() OVER (PARTITION BY site_code, filter_id ORDER BY draw) <= 5
