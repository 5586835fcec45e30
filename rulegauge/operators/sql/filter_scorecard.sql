SELECT * EXCLUDE (mended, partition_day) FROM scorecards WHERE NOT mended
