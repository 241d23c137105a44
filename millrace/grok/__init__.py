"""Grok patterns: named regular expressions whose captures become typed fields."""
