"""Scoring, clustering and recommendation models trained on profiles and activity."""
