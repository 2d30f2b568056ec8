"""Camera efficiency: its factors, the female population model, and the camera inventory."""
