SELECT * EXCLUDE (mended, rejected, scored) FROM verdict_hits WHERE NOT mended
