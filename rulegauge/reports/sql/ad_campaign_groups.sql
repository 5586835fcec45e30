-- Labels spread along the links until none falls any more.
WITH RECURSIVE suspects AS (
    SELECT DISTINCT site_code, ad_id, trigger_at, filter_set
    FROM triggers WHERE has_ad AND trigger_at IS NOT NULL AND len(filter_set) >= 3
),
links AS (
    SELECT DISTINCT site_code, a.ad_id, b.ad_id AS neighbour
    FROM suspects a JOIN suspects b USING (site_code, filter_set)
    WHERE a.ad_id <> b.ad_id AND abs(epoch(a.trigger_at) - epoch(b.trigger_at)) <= 600
),
labels(site_code, ad_id, campaign_id) USING KEY (site_code, ad_id) AS (
    SELECT DISTINCT site_code, ad_id, ad_id FROM links
    UNION ALL
    SELECT l.site_code, l.neighbour, min(fresh.campaign_id)
    FROM labels fresh
    JOIN links l ON l.site_code = fresh.site_code AND l.ad_id = fresh.ad_id
    JOIN recurring.labels known ON known.site_code = l.site_code AND known.ad_id = l.neighbour
    WHERE fresh.campaign_id < known.campaign_id
    GROUP BY l.site_code, l.neighbour
)
SELECT ad_id, site_code, campaign_id, count(*) OVER campaign AS campaign_ads,
    count(was_rejected) OVER campaign AS rejected_ads
FROM labels LEFT JOIN ever_rejected USING (ad_id, site_code)
WINDOW campaign AS (PARTITION BY site_code, campaign_id)
