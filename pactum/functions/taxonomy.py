"""The ordered label lists. Order is match priority: the first hit wins."""

# Contract types, each matched as a case-insensitive substring of a title.
CONTRACT_TYPES = [
    "Affiliate Agreement",
    "Agency Agreement",
    "Co-Branding Agreement",
    "Collaboration Agreement",
    "Consulting Agreement",
    "Development Agreement",
    "Distributor Agreement",
    "Endorsement Agreement",
    "Franchise Agreement",
    "Hosting Agreement",
    "IP Agreement",
    "Joint Venture Agreement",
    "License Agreement",
    "Maintenance Agreement",
    "Manufacturing Agreement",
    "Marketing Agreement",
    "Non-Compete Agreement",
    "Outsourcing Agreement",
    "Promotion Agreement",
    "Reseller Agreement",
    "Service Agreement",
    "Sponsorship Agreement",
    "Strategic Alliance Agreement",
    "Supply Agreement",
    "Transportation Agreement",
]

# Clause types, each matched as a case-insensitive substring of a question.
CLAUSE_TYPES = [
    "Governing Law",
    "Termination For Convenience",
    "Non-Compete",
    "Change Of Control",
    "Assignment",
    "Indemnification",
    "Limitation Of Liability",
    "Intellectual Property Ownership",
]

UNKNOWN_TYPE = "Unknown"
NOT_FOUND = "NOT FOUND"
