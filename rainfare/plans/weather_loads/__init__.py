"""Landing and loading weather data."""
