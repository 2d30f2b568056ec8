"""Patrol planning: cell grading, clustering, patrol car posts and map layers."""
