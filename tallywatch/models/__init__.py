"""Machine learning models that complement the percentage threshold rule."""
