"""Product catalog validation, import and storefront views."""
