"""Models trained on warehouse data: segmentation, recommendations, category prediction and demand."""
