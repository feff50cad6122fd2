"""Models trained on the event history, and the predictions made with them."""
