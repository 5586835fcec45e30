-- The relations that the SQL definitions of the queries share. A statement continues after them.
WITH decisions AS (
    SELECT *,
        timezone(time_zone, timezone('UTC', event_at)) AS local_at,
        coalesce(list_sort(list_distinct(
            list_transform(match_list, lambda m: split_part(m, '|', 1)))), []) AS filter_set
    FROM (
        SELECT *,
            make_date(year::INT, month::INT, day::INT) AS partition_day,
            ad_id IS NOT NULL AND site_code IS NOT NULL AS has_ad,
            CASE WHEN regexp_matches(received, '^\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}')
                THEN try_cast(received[:19] AS TIMESTAMP) END AS event_at,
            from_json(try_cast(matches_json AS JSON), '["VARCHAR"]') AS match_list,
            matches_json IS NOT NULL AND coalesce(json_type(try_cast(matches_json AS JSON)), '')
                NOT IN ('ARRAY', 'NULL') AS bad_list
        FROM decision_events LEFT JOIN site_zones USING (site_code)
    )
),
actions AS (
    SELECT * REPLACE (ad_id::VARCHAR AS ad_id),
        make_date(year::INT, month::INT, day::INT) AS partition_day,
        ad_id IS NOT NULL AND site_code IS NOT NULL AS has_ad,
        coalesce(action IN ('accept', 'edit', 'reject'), false) AS is_final,
        timezone(time_zone, timezone('UTC', received_at)) AS local_at
    FROM moderator_actions LEFT JOIN site_zones USING (site_code)
),
verdicts AS (
    SELECT *,
        make_date(year::INT, month::INT, day::INT) AS partition_day,
        ad_id IS NOT NULL AND site_code IS NOT NULL AS has_ad,
        from_json(own_json, '["VARCHAR"]') AS match_list,
        matches_json IS NOT NULL
            AND coalesce(json_type(own_json), '') NOT IN ('ARRAY', 'NULL') AS bad_list,
        coalesce(rules_json NOT IN ('[]', '["ad-filters"]'), false) AS other_rule,
        from_json(coalesce(misspelt_slot, later_slot), '["VARCHAR"]') AS embedded_list,
        from_json(coalesce(misspelt_slot, first_slot, later_slot), '["VARCHAR"]') AS mended_list
    FROM (
        SELECT *,
            try_cast(matches_json AS JSON) AS own_json,
            try_cast(other_verdicts_json AS JSON) AS others_json,
            others_json -> '$[0].extra.matchesComressed' AS misspelt_slot,
            others_json -> '$[0].extra.matchesCompressed' AS first_slot,
            list_any_value(others_json -> list_transform(
                [1, 2, 3], lambda n: '$[' || n || '].extra.matchesCompressed')) AS later_slot
        FROM verdict_events
    )
),
triggers AS (
    SELECT *, event_at AS trigger_at, decision AS filter_decision
    FROM decisions WHERE source = 'ad-filters'
),
trigger_match_rows AS (
    SELECT *, string_split(match_text, '|') AS pieces,
        pieces[1] AS filter_id, pieces[2] AS filter_version,
        pieces[3] AS filter_body, pieces[4] AS filter_default_decision
    FROM (
        SELECT *, unnest(match_list) AS match_text,
            generate_subscripts(match_list, 1)::INT AS match_index
        FROM triggers
    )
),
firing_rows AS (
    SELECT *, unnest(filter_set) AS filter_id FROM triggers WHERE site_code IS NOT NULL
),
daily_firings AS (
    SELECT site_code, filter_id, partition_day, count(*) AS firings FROM firing_rows GROUP BY ALL
),
rejections AS (
    SELECT * FROM decisions WHERE decision = 'reject' AND moderation_category = 'default' AND has_ad
),
scorer_flags AS (
    SELECT * FROM verdicts
    WHERE source = 'ad-scorer' AND has_ad
        AND verdict_type IN ('ad.verdict.reject', 'ad.verdict.premoderate')
),
ever_rejected AS (SELECT DISTINCT ad_id, site_code, true AS was_rejected FROM rejections),
filter_ads AS (
    SELECT DISTINCT site_code, filter_id, ad_id, was_rejected
    FROM firing_rows LEFT JOIN ever_rejected USING (ad_id, site_code)
    WHERE has_ad
),
filter_sizes AS (
    SELECT site_code, filter_id, count(*) AS ads, count(was_rejected) AS rejected_ads
    FROM filter_ads GROUP BY ALL
),
filter_pairs AS (
    SELECT p.*, a.ads AS ads_a, b.ads AS ads_b, a.rejected_ads AS rejected_a
    FROM (
        SELECT site_code, a.filter_id AS filter_a, b.filter_id AS filter_b,
            count(*) AS shared_ads, count(a.was_rejected) AS shared_rejected
        FROM filter_ads a JOIN filter_ads b USING (site_code, ad_id)
        WHERE a.filter_id <> b.filter_id
        GROUP BY ALL
    ) p
    JOIN filter_sizes a ON a.site_code = p.site_code AND a.filter_id = p.filter_a
    JOIN filter_sizes b ON b.site_code = p.site_code AND b.filter_id = p.filter_b
),
queued_triggers AS (
    SELECT * FROM triggers
    WHERE decision IN ('premoderate', 'postmoderate') AND has_ad AND trigger_at IS NOT NULL
),
final_actions AS (
    SELECT *, received_at AS action_at FROM actions
    WHERE is_final AND has_ad AND received_at IS NOT NULL
),
steps AS (
    SELECT ad_id, site_code, trigger_at AS step_at, 'trigger_' || decision AS step, NULL AS action
    FROM triggers WHERE has_ad AND trigger_at IS NOT NULL AND decision IS NOT NULL
    UNION
    SELECT ad_id, site_code, action_at, 'action_' || action, action FROM final_actions
),
review_rows AS (
    SELECT ad_id, site_code, a.action_at, a.local_at, a.moderator_decision,
        t.trigger_at, t.filter_decision, t.matches_json, t.match_list, t.filter_set,
        date_sub('minute', t.trigger_at, a.action_at) AS latency_min
    FROM (
        SELECT ad_id, site_code, action_at, action_at AS event_at, local_at,
            min(action) AS moderator_decision
        FROM final_actions GROUP BY ALL
    ) a
    ASOF JOIN (
        SELECT * REPLACE (trigger_at + INTERVAL 1 MICROSECOND AS event_at) FROM queued_triggers
        QUALIFY row_number() OVER (PARTITION BY ad_id, site_code, trigger_at
            ORDER BY decision DESC, matches_json DESC NULLS LAST) = 1
    ) t USING (ad_id, site_code, event_at)
),
filter_reviews AS (SELECT *, unnest(filter_set) AS filter_id FROM review_rows),
review_counts AS (
    SELECT site_code, filter_id, count(*) AS reviews,
        count(*) FILTER (moderator_decision = 'reject') AS rejected
    FROM filter_reviews GROUP BY ALL
),
version_reviews AS (
    SELECT DISTINCT ad_id, site_code, action_at, moderator_decision, trigger_at,
        string_split(m, '|')[1] AS filter_id, string_split(m, '|')[2] AS filter_version
    FROM (SELECT *, unnest(match_list) AS m FROM review_rows)
    WHERE contains(m, '|')
),
outcomes AS (
    SELECT ad_id, site_code, a.moderator_decision, t.filter_decision, t.match_list,
        t.trigger_at, a.action_at, t.local_at AS trigger_local, a.local_at AS action_local
    FROM (
        SELECT ad_id, site_code, action_at, action_at AS event_at, local_at,
            local_at::DATE AS run_date, min(action) AS moderator_decision
        FROM final_actions WHERE local_at::DATE - partition_day IN (0, 1) GROUP BY ALL
    ) a
    ASOF JOIN (
        SELECT * REPLACE (trigger_at + INTERVAL 1 MICROSECOND AS event_at)
        FROM (SELECT *, unnest([partition_day, partition_day + 1]) AS run_date FROM queued_triggers)
        QUALIFY row_number() OVER (PARTITION BY ad_id, site_code, run_date, trigger_at
            ORDER BY decision DESC, matches_json DESC NULLS LAST) = 1
    ) t USING (ad_id, site_code, run_date, event_at)
    UNION ALL
    SELECT ad_id, site_code, 'autoreject', decision, match_list, trigger_at, NULL, local_at, NULL
    FROM triggers WHERE decision = 'reject' AND local_at::DATE - partition_day IN (0, 1)
),
hits AS (
    SELECT ad_id, site_code, pieces[1] AS filter_id, pieces[2] AS filter_version,
        pieces[3] AS filter_body, pieces[4] AS filter_default_decision,
        match_list AS filter_legacy, moderator_decision, filter_decision,
        date_sub('minute', trigger_at, action_at)::VARCHAR AS date_diff_min,
        trigger_local AS trigger_timestamp, action_local AS moderator_decision_timestamp,
        strftime(settled, '%-H') AS hours, strftime(settled, '%Y') AS year,
        strftime(settled, '%m') AS month, strftime(settled, '%d') AS day
    FROM (
        SELECT *, string_split(unnest(match_list), '|') AS pieces,
            coalesce(action_local, trigger_local) AS settled
        FROM outcomes
    )
),
dated_hits AS (SELECT *, make_date(year::INT, month::INT, day::INT) AS hit_date FROM hits),
decision_counts AS (
    SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision,
        moderator_decision, filter_decision, trigger_timestamp, hours,
        count(ad_id)::INT AS total_decisions, year, month, day
    FROM hits GROUP BY ALL
),
ranked_accepts AS (
    SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision,
        moderator_decision, filter_decision, trigger_timestamp, ad_id, hours, year, month, day,
        hit_date,
        row_number() OVER (PARTITION BY site_code, filter_id, filter_version
            ORDER BY trigger_timestamp DESC, ad_id, filter_body, filter_default_decision,
                filter_decision, hours, hit_date) AS recency_rank
    FROM dated_hits WHERE moderator_decision = 'accept'
),
samples_by_run AS (
    SELECT * EXCLUDE (recency_rank)
    FROM (SELECT *, unnest([hit_date, hit_date + 1, hit_date + 2]) AS run_date FROM ranked_accepts)
    QUALIFY row_number() OVER (
        PARTITION BY run_date, site_code, filter_id, filter_version ORDER BY recency_rank) <= 5
),
collapsed_verdicts AS (
    SELECT mended, ad_id, site_code, partition_day,
        if(source = 'ad-filters', 'own', 'embedded') AS origin,
        CASE WHEN source = 'ad-filters' THEN v.match_list
            WHEN mended THEN mended_list ELSE embedded_list END AS match_list,
        bool_or(if(source = 'ad-filters', other_rule, source = 'ad-scorer')) AS co_detected
    FROM (SELECT *, unnest([false, true]) AS mended FROM verdicts WHERE source IS NOT NULL) v
    GROUP BY ALL
),
verdict_hits AS (
    SELECT mended, partition_day, ad_id, site_code, origin,
        pieces[1] AS filter_id, pieces[2] AS filter_version,
        pieces[3] AS filter_body, pieces[4] AS filter_default_decision, co_detected,
        EXISTS (FROM rejections r WHERE r.ad_id = v.ad_id AND r.site_code = v.site_code
            AND r.partition_day = v.partition_day) AS rejected,
        EXISTS (FROM scorer_flags s WHERE s.ad_id = v.ad_id AND s.site_code = v.site_code
            AND s.partition_day = v.partition_day) AS scored
    FROM (SELECT *, string_split(unnest(match_list), '|') AS pieces FROM collapsed_verdicts) v
),
scorecards AS (
    SELECT mended, partition_day, site_code,
        filter_id, filter_version, filter_body, filter_default_decision,
        count(*) AS hit_count,
        (count(*) FILTER (rejected))::INT AS filter_detection,
        (count(*) FILTER (rejected AND NOT scored AND NOT co_detected))::INT
            AS filter_detection_only,
        count(ad_id) FILTER (NOT rejected) / count(*) AS avg_filter_false_positive,
        (count(ad_id) FILTER (NOT rejected AND NOT (mended AND scored)))::INT
            AS filter_false_positive_only,
        strftime(partition_day, '%Y') AS year, strftime(partition_day, '%m') AS month,
        strftime(partition_day, '%d') AS day
    FROM verdict_hits GROUP BY ALL
),
scores AS (SELECT * EXCLUDE (mended, partition_day, hit_count) FROM scorecards WHERE NOT mended),
daily_totals AS (
    SELECT 'filter_hits' AS table_name, hit_date AS partition_day, site_code,
        count(*) AS row_count, count(DISTINCT filter_id) AS distinct_filters,
        coalesce(sum(date_diff_min::BIGINT), 0)::BIGINT AS control_total
    FROM dated_hits GROUP BY ALL
    UNION ALL
    SELECT 'filter_redundancy', partition_day, site_code, count(*), count(DISTINCT filter_id),
        sum(filter_detection)::BIGINT
    FROM scorecards WHERE NOT mended GROUP BY ALL
    UNION ALL
    SELECT 'filter_decision_counts', make_date(year::INT, month::INT, day::INT), site_code,
        count(*), count(DISTINCT filter_id), sum(total_decisions)::BIGINT
    FROM decision_counts GROUP BY ALL
)
