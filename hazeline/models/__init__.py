"""Models trained on the readings. Training is distributed, and scoring is a plain column expression."""
