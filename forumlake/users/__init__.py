"""User onboarding, activation and retention analytics."""
