"""Models trained on the clean layer: no-show risk, slot demand and patient segments."""
