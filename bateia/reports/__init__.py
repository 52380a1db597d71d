"""Business reports on Silver and Gold."""
