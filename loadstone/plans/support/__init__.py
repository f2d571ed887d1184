"""Reports for the support and moderation teams."""
