"""Models trained on historical data: cancellation risk, response, segmentation and recommendation."""
