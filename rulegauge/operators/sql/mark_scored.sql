SELECT * EXCLUDE (mended), rejected AND scored AS scored_rejection
FROM verdict_hits WHERE NOT mended
