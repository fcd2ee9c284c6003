"""Customer satisfaction (CSAT) analysis: survey scores, selected attributes and comments."""
