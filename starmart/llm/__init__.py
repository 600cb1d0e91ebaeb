"""Text preprocessing operators for language model training. Nothing else in starmart imports them."""
