"""Source priority and reliability ratings, severity scores, and severity and confidence bands."""

# Sources in descending priority. Unlisted sources tie for the lowest priority.
SOURCE_ORDER = ("nvd", "github", "osv", "mitre")

# Reliability rating by exact source name.
SOURCE_RELIABILITY = {
    "nvd": "Very High",
    "github": "High",
    "osv": "Moderate",
    "mitre": "High",
}
UNKNOWN_RELIABILITY = "Unknown"

# Score for each advisory severity label. Any other label scores 0.
LABEL_SEVERITY = {"CRITICAL": 9.0, "HIGH": 7.0, "MODERATE": 5.0, "LOW": 3.0}

MAX_SEVERITY = 10.0
HIGH_SEVERITY = 7.0
SEVERITY_PER_AFFECTED_PACKAGE = 2.0

# Inclusive lower bounds of the severity bands, highest first.
SEVERITY_BANDS = ((9.0, "critical"), (7.0, "high"), (5.0, "moderate"), (3.0, "low"))
LOWEST_SEVERITY_BAND = "minimal"

# Inclusive lower bounds of the confidence bands, highest first.
CONFIDENCE_BANDS = ((0.8, "Very High"), (0.6, "High"), (0.4, "Moderate"), (0.2, "Low"))
LOWEST_CONFIDENCE_BAND = "Very Low"

# Placeholders for values missing from a feed.
UNKNOWN_PACKAGE = "UNKNOWN"
NO_DESCRIPTION = "No description available"
