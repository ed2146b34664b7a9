"""Machine learning models trained on trips and the follower graph."""
