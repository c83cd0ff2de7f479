"""Jobs for deployments, their settings and their dependencies."""
