"""Keywords that tag a description with a risk category or a technology topic."""

OTHER = "Other"

# Risk categories in order of precedence, each mapped to the lowercase substrings to match.
CATEGORY_KEYWORDS = {
    "Broken Access Control": (
        "access control",
        "authorization",
        "permission",
        "privilege",
    ),
    "Cryptographic Failures": ("crypto", "encrypt", "tls", "ssl", "cipher"),
    "Injection": ("sql", "command injection", "xpath", "nosql", "ldap injection"),
    "Insecure Design": ("design flaw", "architectural", "business logic"),
    "Security Misconfiguration": ("config", "default setting", "hardcoded", "setup"),
    "Vulnerable Components": ("dependency", "outdated", "component", "library"),
    "Authentication Failures": ("auth", "login", "password", "credential"),
    "Software Integrity Failures": ("integrity", "supply chain", "update mechanism"),
    "Logging Failures": ("log", "monitor", "audit", "track"),
    "Server-Side Request Forgery": ("ssrf", "request forgery", "server side request"),
}
CATEGORIES = tuple(CATEGORY_KEYWORDS)

# Maps a category to its name in the ranking history, where the two differ.
RANKED_NAME_OF_CATEGORY = {
    "Cryptographic Failures": "Sensitive Data Exposure",
    "Vulnerable Components": "Using Components with Known Vulnerabilities",
    "Authentication Failures": "Broken Authentication",
    "Software Integrity Failures": "Insecure Deserialization",
    "Logging Failures": "Insufficient Logging & Monitoring",
    "Server-Side Request Forgery": "Side Request Forgery",
}
CLASS_NAMES = tuple(
    RANKED_NAME_OF_CATEGORY.get(category, category) for category in CATEGORIES
)

# Maps each topic flag to the lowercase keywords or regular expressions that set it.
TOPIC_PATTERNS = {
    "has_cwe": ("cwe-",),
    "has_version": (r"v[0-9]+\.[0-9]", r"version [0-9]"),
    "has_package": ("npm", "pip", "gem", "maven", "nuget", "composer"),
    "has_framework": ("django", "flask", "spring", "rails", "angular", "react", "vue"),
    "has_cloud": ("aws", "azure", "gcp", "cloud"),
    "has_auth": ("auth", "login", "password", "credential", "session"),
    "has_database": ("sql", "nosql", "database", "mongodb", "mysql", "postgresql"),
    "has_api": ("api", "endpoint", "rest", "graphql", "grpc"),
    "has_crypto": ("encrypt", "decrypt", "cipher", "crypto", "tls", "ssl"),
    "has_file_ops": ("file", "directory", "path", "upload", "download"),
}
