"""MLlib extensions for classification: reproducible splits, uncapped text features, extra trees and metrics."""
