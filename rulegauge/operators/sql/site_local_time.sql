SELECT ad_id, site_code, trigger_at, local_at AS trigger_local FROM triggers
