"""Binary sentiment classification of reviews."""
