"""Reports for writing and tuning filters, implemented as DataFrame transformations."""
