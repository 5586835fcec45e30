SELECT * EXCLUDE (mended, scored) FROM verdict_hits WHERE NOT mended
