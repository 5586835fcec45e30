SELECT DISTINCT ad_id, site_code, partition_day FROM rejections
