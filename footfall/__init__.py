"""Spark clickstream analytics for shop events, web access logs and app-marketing events."""
