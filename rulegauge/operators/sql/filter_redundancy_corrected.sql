SELECT * EXCLUDE (mended, partition_day, hit_count) FROM scorecards WHERE mended
