"""Crowdfunding campaigns: cleaning the export and predicting which campaigns get funded."""
