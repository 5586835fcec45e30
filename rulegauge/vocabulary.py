"""Labels used in the moderation logs and column groups shared by all jobs."""

# Detector names as they appear in the logs' `source` field.
FILTERS_SOURCE = "ad-filters"
SCORER_SOURCE = "ad-scorer"

# Combined decisions that send an ad to a moderator.
QUEUES = ("premoderate", "postmoderate")

# Routing outcomes for an ad, ordered from least to most strict.
ROUTES = ("accept", "postmoderate", "premoderate", "reject")

# Moderator actions that close a review.
FINAL_ACTIONS = ("accept", "edit", "reject")

# Verdict types indicating that the scorer flagged an ad.
SCORER_FLAG_VERDICTS = ("ad.verdict.reject", "ad.verdict.premoderate")

# Exact `rules_json` values indicating that no other detector flagged the ad.
NO_OTHER_RULES = ("[]", '["ad-filters"]')

# Both spellings of the key that holds the match list in an embedded verdict.
MATCHES_KEY = "matchesCompressed"
MISSPELT_MATCHES_KEY = "matchesComressed"

# Default time zone per site, for deployments without a time zone table.
SITE_ZONES = {
    "bg": "Europe/Sofia",
    "kz": "Asia/Almaty",
    "pl": "Europe/Warsaw",
    "pt": "Europe/Lisbon",
    "ro": "Europe/Bucharest",
    "ua": "Europe/Kiev",
    "uz": "Asia/Tashkent",
}

AD_KEY = ["ad_id", "site_code"]
FILTER_KEY = ["site_code", "filter_id"]
VERSION_KEY = [*FILTER_KEY, "filter_version"]
MATCH_FIELDS = ["filter_id", "filter_version", "filter_body", "filter_default_decision"]
DAY_PARTITION_COLUMNS = ["year", "month", "day"]
