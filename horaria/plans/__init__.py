"""The scheduled jobs: the monthly refresh and the weekly progress, with their state."""
