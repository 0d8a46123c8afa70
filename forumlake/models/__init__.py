"""Predictions, recommendations and scores learned from forum activity."""
