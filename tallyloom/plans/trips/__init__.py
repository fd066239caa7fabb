"""Bike-share usage analysis for members and casual riders."""
