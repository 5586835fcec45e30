SELECT * EXCLUDE (mended) FROM collapsed_verdicts WHERE NOT mended AND origin = 'embedded'
